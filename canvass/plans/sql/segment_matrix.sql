SELECT * FROM scaled_segment_cells PIVOT (
    any_value(z) FOR feature IN (
        'income', 'age_2014', 'recency', 'tenure_days', 'total_spend', 'total_purchases', 'children_at_home',
        'num_deals_purchases', 'num_web_visits_month', 'wine_spend_share', 'meat_spend_share',
        'web_purchase_share', 'catalog_purchase_share'
    )
)
