"""Employee photo objects in the data lake and the catalog that references them."""
