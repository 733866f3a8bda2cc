"""Models for reviewing deletes and imputing missing values."""
