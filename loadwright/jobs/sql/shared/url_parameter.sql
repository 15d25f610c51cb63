-- The first value of a parameter among the pairs of a query string; null if it is absent or empty.
nullif(substr([pair FOR pair IN pairs IF starts_with(pair, '$1=')][1], length('$1=') + 1), '')
