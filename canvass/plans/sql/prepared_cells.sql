-- Each customer's model inputs under the preprocessing of their home fold, one row per feature.
SELECT customer_id, fold, feature, if(selected, (least(coalesce(x, fill), cap) - mean) / spread, NULL) AS value
FROM (SELECT *, home_fold AS fold FROM feature_cells)
    LEFT JOIN fold_preprocessing_fit USING (fold, feature)
    LEFT JOIN fold_anova USING (fold, feature)
