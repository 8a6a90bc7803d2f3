"""The warehouse jobs: staging, dimensions, the sales fact, the marts and the refresh that runs them."""
