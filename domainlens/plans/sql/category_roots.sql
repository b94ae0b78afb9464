WITH RECURSIVE walk(start, cur, depth, path) AS (
    SELECT id, id, 0, [id] FROM taxonomy_nodes
    UNION ALL
    SELECT w.start, n.parent, w.depth + 1, list_append(w.path, n.parent)
    FROM walk w JOIN taxonomy_nodes n ON w.cur = n.id
    WHERE n.parent IS NOT NULL AND n.parent <> 0 AND NOT list_contains(w.path, n.parent)
), ends AS (
    SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start
)
SELECT t.id AS category_id, t.name,
       CASE WHEN r.id IS NOT NULL AND (r.parent IS NULL OR r.parent = 0) THEN e.cur END AS root_id,
       CASE WHEN r.id IS NOT NULL AND (r.parent IS NULL OR r.parent = 0) THEN r.name END AS root_name,
       CASE WHEN r.id IS NOT NULL AND (r.parent IS NULL OR r.parent = 0) THEN e.depth END AS depth
FROM taxonomy_nodes t JOIN ends e ON t.id = e.start LEFT JOIN taxonomy_nodes r ON e.cur = r.id
