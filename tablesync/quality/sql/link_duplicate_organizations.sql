-- The full transitive closure, which only small data can afford.
WITH RECURSIVE holdings AS (
    SELECT id, 'domain' AS kind, lower(trim(unnest(domain_names), ' ')) AS value FROM organizations
    UNION
    SELECT id, 'outside', external_id FROM organizations
), links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM holdings AS a JOIN holdings AS b USING (kind, value)
    WHERE trim(value, ' ') != '' AND a.id != b.id
), reachable AS (
    SELECT id, id AS other FROM organizations WHERE id IS NOT NULL
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reachable GROUP BY id
