"""DataFrame-to-DataFrame operators: cleaning, linking, resolution, reports and audits."""
