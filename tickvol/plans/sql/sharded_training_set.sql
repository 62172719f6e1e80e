SELECT * FROM weighted_training_set
