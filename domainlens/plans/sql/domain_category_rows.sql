-- Each domain's content categories from its latest parsable payload.
WITH latest AS (
    SELECT domain, arg_max(payload, (requested_at, request_id)) AS payload
    FROM category_payloads WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' GROUP BY domain
), items AS (
    SELECT domain, pos, json_extract(payload, '$.loaderData."routes/domains/feedback/$domain".domainCategories.content_categories[' || pos || ']') AS c
    FROM (SELECT domain, payload, unnest(range(CAST(coalesce(json_array_length(payload,
        '$.loaderData."routes/domains/feedback/$domain".domainCategories.content_categories'), 0) AS BIGINT))) AS pos FROM latest)
), typed AS (
    SELECT domain, pos, TRY_CAST(json_extract(c, '$.id') AS INTEGER) AS id,
           TRY_CAST(json_extract(c, '$.super_category_id') AS INTEGER) AS super_category_id, json_extract_string(c, '$.name') AS name
    FROM items
)
SELECT domain, id AS category_id, arg_min(super_category_id, pos) AS super_category_id, arg_min(name, pos) AS name
FROM typed WHERE id IS NOT NULL GROUP BY domain, id
