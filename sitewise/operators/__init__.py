"""Table operators shared by the jobs: dedup, gap filling, exact quantiles, shares."""
