WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind = 'new_account'
),
typed AS (
    SELECT *,
           body->>'full_name' AS full_name,
           body->>'email' AS email,
           body->>'password_hash' AS password_hash,
           CASE WHEN NOT json_exists(body, 'registered_at') THEN received_at ELSE
               try_cast(regexp_extract(body->>'registered_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) END AS registered_at,
           coalesce(length(full_name) <= 50 AND length(email) <= 50 AND length(password_hash) <= 255
               AND registered_at IS NOT NULL, false) AS conforms
    FROM sent
),
alone AS (
    SELECT *,
           CASE WHEN NOT conforms THEN 'bad_payload'
                WHEN (university_id IN (SELECT university_id FROM universities)) IS NOT TRUE
                    THEN 'unknown_university'
                WHEN NOT contains(email, '@') THEN 'failed_check'
           END AS fault
    FROM typed
),
judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN folded IN (SELECT strip_accents(lower(email)) FROM accounts)
                    OR row_number() OVER (PARTITION BY fault, folded ORDER BY request_id) > 1
                    THEN 'duplicate_email'
           END AS reason
    FROM (SELECT *, strip_accents(lower(email)) AS folded FROM alone)
)
SELECT request_id, reason,
       if(reason IS NULL, (SELECT coalesce(max(user_id), 0) FROM accounts)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id), NULL) AS user_id,
       if(reason IS NULL, university_id, NULL) AS university_id,
       if(reason IS NULL, full_name, NULL) AS full_name,
       if(reason IS NULL, email, NULL) AS email,
       if(reason IS NULL, registered_at, NULL) AS registered_at
FROM judged
