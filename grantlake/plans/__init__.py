"""The funding model: silver and gold tables, their refresh, and the reports built on them."""
