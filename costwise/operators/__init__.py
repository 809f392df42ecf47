"""DataFrame-to-DataFrame operators: ordering, quantiles, validation,
enrichment, isolation forest, outliers, KPIs, profiles, findings, time
series, legacy preparation and neighbour regression."""
