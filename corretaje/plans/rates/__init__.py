"""Commission rates: special policy rates, agent commission plans and product defaults."""
