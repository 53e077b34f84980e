"""Small MLlib models that impute missing values in the feeds and forecast costs for the budget."""
