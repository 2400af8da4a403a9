WITH gated AS (
    SELECT *, {{missed_flags}}
    FROM (SELECT *, {{rule_flags}} FROM ({{daily_bronze}}) WHERE transaction_id IS NOT NULL)
    WINDOW gate AS (PARTITION BY ingest_day)
)
SELECT held.transaction_id, held.ingest_day AS quarantined_day, held.amount, sound.ingest_day AS released_day,
       sound.amount AS released_amount, (sound.ingest_day - held.ingest_day)::INT AS days_held
FROM (SELECT * FROM gated WHERE {{is_quarantined}}) held
ASOF LEFT JOIN (SELECT * FROM gated WHERE is_positive AND is_in_range) sound
    ON held.transaction_id = sound.transaction_id AND held.ingest_day < sound.ingest_day
