"""DataFrame-to-DataFrame operators of cohort analysis: lines, customers, cells, reports."""
