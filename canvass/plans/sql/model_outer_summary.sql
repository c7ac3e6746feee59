SELECT model_name, metric, count(x) AS folds, avg(x) AS mean, stddev_samp(x) AS sd
FROM outer_fold_metrics
    UNPIVOT INCLUDE NULLS (x FOR metric IN (roc_auc, average_precision, f1, "precision", recall, contact_fraction))
GROUP BY ALL
