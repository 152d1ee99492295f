"""DataFrame operators: cleaning, staging, reports, marts, insights and audits."""
