"""DataFrame operators: work list, catalogs, profiles, links, scores and audits."""
