"""Store sales reports on customers, products and revenue trends."""
