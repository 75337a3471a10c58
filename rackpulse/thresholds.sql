-- The default alert level of each metric.
SELECT metric, level::DOUBLE AS threshold
FROM (VALUES ('cpu', 81.48), ('mem', 72.92), ('net', 4776.43), ('disk', 4881.54)) t(metric, level)
