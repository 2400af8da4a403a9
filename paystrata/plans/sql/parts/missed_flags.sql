avg(has_id::INT) OVER gate < 1.0 AS id_missed,
avg(is_positive::INT) OVER gate < 0.99 AS positive_missed,
avg(is_in_range::INT) OVER gate < 0.995 AS range_missed
