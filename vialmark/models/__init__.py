"""Small models for drug classification, WAC imputation, ASP forecasting and trend clustering."""
