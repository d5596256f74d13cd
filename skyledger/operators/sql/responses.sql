-- Each response once, with its days and the reason if it is unusable as a whole.
SELECT *,
       CASE WHEN status_code <> 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_type(document, '$.days') <> 'ARRAY' THEN 'bad_days' END AS reason,
       json_extract(document, '$.days[*]') AS days
FROM (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document
    FROM (SELECT DISTINCT * FROM api_responses)
)
