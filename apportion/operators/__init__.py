"""DataFrame -> DataFrame steps: cube reads, ledger spend, hierarchy, rules, base table, strategies, validation."""
