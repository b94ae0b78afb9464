WITH usable AS (
    SELECT domain, arg_max(payload, (requested_at, request_id)) AS payload
    FROM rank_payloads WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT' GROUP BY domain
), items AS (
    SELECT domain, unnest(range(CAST(coalesce(json_array_length(payload, '$.ranks'), 0) AS BIGINT))) AS pos, payload FROM usable
), vals AS (
    SELECT domain, pos,
        CAST(try_strptime(json_extract_string(payload, '$.ranks[' || pos || '].date'), '%Y-%m-%d') AS DATE) AS date,
        TRY_CAST(json_extract(payload, '$.ranks[' || pos || '].rank') AS INTEGER) AS rank
    FROM items
)
SELECT domain, date, arg_min(rank, pos) AS rank FROM vals WHERE date IS NOT NULL AND rank IS NOT NULL GROUP BY domain, date
