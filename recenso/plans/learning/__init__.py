"""Models fitted to census data: PCA index weights, nearest neighbours, clustering and missing-value prediction."""
