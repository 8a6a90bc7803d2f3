"""Generic DataFrame transformations with no delivery-specific business logic."""
