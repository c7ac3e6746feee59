SELECT * EXCLUDE (bundle_name) FROM bundle_batch_scoring WHERE bundle_name = 'linear'
