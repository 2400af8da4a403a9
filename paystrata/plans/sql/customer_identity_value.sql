WITH RECURSIVE clues AS (
    SELECT user_id, [lower(trim(email, ' '))] AS clue FROM silver_orders WHERE user_id IS NOT NULL AND contains(email, '@')
    UNION
    SELECT user_id, [card_last4, ip_address] FROM silver_orders
    WHERE user_id IS NOT NULL AND card_last4 != '' AND ip_address NOT IN ('', '0.0.0.0')
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY clue) AS hub FROM clues
), links AS (
    SELECT user_id AS here, hub AS there FROM spokes UNION SELECT hub, user_id FROM spokes
), reached(origin, user_id) AS (
    SELECT user_id, user_id FROM silver_orders WHERE user_id IS NOT NULL
    UNION
    SELECT origin, there FROM reached JOIN links ON user_id = here WHERE there > origin
)
SELECT user_id, person_id, count(*) OVER person AS accounts, (sum(count(*)) OVER person)::BIGINT AS person_transactions,
       coalesce(sum(sum(amount)) OVER person, 0) AS person_revenue
FROM silver_orders JOIN (SELECT user_id, min(origin) AS person_id FROM reached GROUP BY user_id) USING (user_id)
GROUP BY user_id, person_id
WINDOW person AS (PARTITION BY person_id)
