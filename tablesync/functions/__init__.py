"""Column expressions for JSON parsing and type conversion, custom attributes and UTC time arithmetic."""
