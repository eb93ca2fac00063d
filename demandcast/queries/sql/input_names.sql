SELECT ['consumption', 'lag_1', 'lag_2', 'lag_7', 'rm_7', 'rm_14', 'rm_30', 'rs_7', 'rs_14', 'delta_1',
        'cloud_cover', 'sunshine', 'global_radiation', 'max_temp', 'mean_temp', 'min_temp',
        'precipitation', 'pressure', 'snow_depth', 'dow_sin', 'dow_cos', 'doy_sin', 'doy_cos']
