"""Article, market basket, promotion and footfall analytics."""
