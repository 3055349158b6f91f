"""Models that help readers navigate contributions: tag suggestion, theme classification and topic modelling."""
