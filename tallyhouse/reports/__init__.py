"""Finance, marketing, merchandising and supply chain reports built on staged data."""
