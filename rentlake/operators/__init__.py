"""DataFrame-to-DataFrame operators: cleansing, versions, graphs, intervals."""
