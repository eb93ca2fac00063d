WITH scaler AS (
    SELECT unnest(feature_names) AS feature, unnest(scaler_mean) AS mean, unnest(scaler_scale) AS scale
    FROM (${newest_model})
), scaled AS (
    SELECT date, feature, (value - mean) / if(scale = 0, 1, scale) AS z
    FROM (${household_input_cells}) JOIN scaler USING (feature)
)
SELECT date_trunc('month', date)::DATE AS month_start, feature, count(*) AS n_rows,
       avg(z) AS shift, stddev_pop(z) AS spread
FROM scaled
GROUP BY 1, 2
