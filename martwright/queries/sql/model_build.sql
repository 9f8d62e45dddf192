WITH ${model_counts}
SELECT * FROM model_counts
