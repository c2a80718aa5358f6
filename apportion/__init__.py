"""Budget revenue apportionment on Spark: cube reads, ledger spend, cost-centre hierarchy
and the rules that decide how much revenue each project recognises."""
