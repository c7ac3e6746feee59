SELECT fold, feature, fill, cap, avg(x) AS mean, stddev_pop(x) AS spread FROM fit_cells GROUP BY ALL
