"""Machine learning models for the sales data. Spark prepares the features, fits the model and scores every row."""
