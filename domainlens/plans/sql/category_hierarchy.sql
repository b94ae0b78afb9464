WITH c AS (SELECT * FROM domain_category_rows),
r AS (
    SELECT c.domain, c.category_id, coalesce(n.name, c.name) AS category, coalesce(n.parent, c.super_category_id) AS parent
    FROM c LEFT JOIN taxonomy_nodes n ON c.category_id = n.id
)
SELECT r.domain, r.category_id, r.category,
       CASE WHEN r.parent IS NULL OR r.parent = 0 THEN r.category ELSE p.name END AS super_category
FROM r LEFT JOIN taxonomy_nodes p ON r.parent = p.id
