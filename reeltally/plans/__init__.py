"""End-to-end batch jobs: each reads its inputs, transforms them and publishes the results to a store."""
