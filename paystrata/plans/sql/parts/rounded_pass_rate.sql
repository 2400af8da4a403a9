(count(*) FILTER (ok) * 20000 + count(*)) // (2 * count(*)) / 10000
