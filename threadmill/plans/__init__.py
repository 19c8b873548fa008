"""End-to-end plans: the wide table, its rollups and the multi-stage pipeline that builds them."""
