"""DataFrame transformations that take sales from raw text to the business marts."""
