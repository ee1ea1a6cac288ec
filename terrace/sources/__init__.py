"""Where data comes from and goes to: landed CSV documents, stored tables and databases."""
