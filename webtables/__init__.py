"""Entity/value datasets from the HTML tables of crawled pages, built with PySpark.

`plans.jobs` holds one function per job over a folder of stored tables;
`plans.pipelines` composes the DataFrame operators of `operators` and the
sources of `sources`; `streaming` keeps the same results up to date as files
arrive; `config.Params` holds every rule as a parameter.
"""
