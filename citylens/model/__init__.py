"""The data model: requests, reconciled daily series and the star schema built from them."""
