"""DataFrame transforms: each takes and returns a DataFrame and leaves planning to Catalyst.

Modules: ``loads`` (current rows), ``volume`` (weekly roll-ups), ``filters``,
``projection``, ``joins`` (size-checked master joins), ``stats`` (series
statistics), ``smoothing`` (centred moving averages), ``seasonality``
(trend ratios and seasonal indices), ``calendar`` (period columns),
``validation`` (rules and reasons), ``extract`` (typed loading of text
extracts), ``forecast`` (MLlib models and metrics), ``least_squares``
(grouped models from distributed normal equations), ``ordering`` (top rows
and previews).
"""
