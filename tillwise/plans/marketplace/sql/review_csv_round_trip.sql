SELECT * FROM market_reviews
