-- One taxonomy node per id from every parsable payload; the latest payload wins.
WITH ok AS (
    SELECT request_id, requested_at, payload FROM category_payloads WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), items AS (
    SELECT request_id, requested_at,
           json_extract(payload, '$.loaderData."routes/domains/feedback/$domain".intelCategories[' || pos || ']') AS n
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload,
        '$.loaderData."routes/domains/feedback/$domain".intelCategories'), 0) AS BIGINT))) AS pos FROM ok)
), typed AS (
    SELECT request_id, requested_at, TRY_CAST(json_extract(n, '$.id') AS INTEGER) AS id,
           TRY_CAST(json_extract(n, '$.super_category_id') AS INTEGER) AS parent, json_extract_string(n, '$.name') AS name
    FROM items
)
SELECT id, arg_max(parent, (requested_at, request_id)) AS parent, arg_max(name, (requested_at, request_id)) AS name
FROM typed WHERE id IS NOT NULL GROUP BY id
