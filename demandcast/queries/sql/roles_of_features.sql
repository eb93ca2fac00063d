-- Row index and role, for a relation `features` whose series differ in `series_key`.
SELECT * EXCLUDE (series_key, n, skipped, n_train),
       CASE WHEN row_index < skipped THEN 'warmup'
            WHEN row_index < skipped + 8 * n_train // 10 THEN 'fit'
            WHEN row_index < skipped + n_train THEN 'validation'
            ELSE 'test' END AS role,
       y_next - consumption AS y_delta
FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY date) - 1 AS row_index,
           count(*) OVER (PARTITION BY series_key) AS n, if(n > 35, 35, 0) AS skipped,
           9 * (n - skipped) // 10 AS n_train
    FROM features
)
