"""Multi-step jobs: the weekly publish, its replace, backfill and restatement variants."""
