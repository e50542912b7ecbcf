WITH registered AS (
-- include register_accounts
),
users AS (
    SELECT user_id, is_admin, is_seller, is_buyer FROM accounts
    UNION ALL
    SELECT user_id, false, false, false FROM registered WHERE reason IS NULL
),
sent AS (
    SELECT DISTINCT f.request_id, kind, received_at,
           if(user_request_id IS NULL, f.user_id, registered.user_id) AS named_id,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM followup_requests f
    ANTI JOIN write_requests USING (request_id)
    LEFT JOIN registered ON registered.request_id = user_request_id
    WHERE kind IN ('grant_admin', 'grant_seller', 'grant_buyer')
),
typed AS (
    SELECT *,
           list_filter(json_keys(body),
                       lambda k: json_type(body, '$."' || k || '"') NOT IN ('VARCHAR', 'NULL')) AS odd,
           body->>'permission_level' AS level,
           body->>'support_area' AS area,
           CASE WHEN NOT json_exists(body, 'assigned_at') THEN received_at ELSE
               try_cast(regexp_extract(body->>'assigned_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) END AS since,
           try_cast(regexp_extract(body->>'rating', '^-?\d{1,2}(\.\d)?$') AS DECIMAL(3, 1)) AS stars,
           CASE WHEN NOT json_exists(body, 'completed_sales') THEN 0 ELSE
               try_cast(regexp_extract(body->>'completed_sales', '^-?\d+$') AS INTEGER) END AS sales,
           body->>'search_preferences' AS wishes,
           coalesce(body IS NOT NULL AND CASE kind
               WHEN 'grant_admin' THEN length(level) <= 20 AND length(area) <= 50
                   AND since IS NOT NULL AND NOT odd && ['permission_level', 'support_area']
               WHEN 'grant_seller' THEN stars IS NOT NULL AND sales IS NOT NULL
                   AND NOT odd && ['rating', 'completed_sales']
               ELSE coalesce(length(wishes), 0) <= 255 AND NOT odd && ['search_preferences']
           END, false) AS conforms
    FROM sent
),
alone AS (
    SELECT *,
           CASE WHEN NOT conforms THEN 'bad_payload'
                WHEN user_id IS NULL THEN 'unknown_user'
                WHEN kind = 'grant_admin' AND level NOT IN ('SuperAdmin', 'Moderador', 'Soporte')
                    OR kind = 'grant_seller' AND (stars NOT BETWEEN 0 AND 10 OR sales < 0)
                    THEN 'failed_check'
                WHEN CASE kind WHEN 'grant_admin' THEN is_admin WHEN 'grant_seller' THEN is_seller
                               ELSE is_buyer END THEN 'duplicate_role'
           END AS fault
    FROM typed LEFT JOIN users ON user_id = named_id
),
judged AS (
    SELECT *,
           coalesce(fault, if(row_number() OVER (PARTITION BY fault, user_id, kind ORDER BY request_id) > 1,
                              'duplicate_role', NULL)) AS reason,
           if(reason IS NULL, kind, NULL) AS given
    FROM alone
)
SELECT request_id, kind, user_id, reason,
       if(given = 'grant_admin', level, NULL) AS permission_level,
       if(given = 'grant_admin', area, NULL) AS support_area,
       if(given = 'grant_admin', since, NULL) AS assigned_at,
       if(given = 'grant_seller', stars, NULL) AS rating,
       if(given = 'grant_seller', sales, NULL) AS completed_sales,
       if(given = 'grant_buyer', wishes, NULL) AS search_preferences
FROM judged
