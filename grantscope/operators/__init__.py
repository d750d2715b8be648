"""DataFrame-to-DataFrame operators of the audit, compliance, policy and activity jobs."""
