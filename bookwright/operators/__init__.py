"""DataFrame transformations: accounting logic and the general-purpose operators it is built on."""
