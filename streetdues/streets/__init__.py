"""Analysis of how closures affect the street network, independent of compensation."""
