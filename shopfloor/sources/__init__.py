"""Sources and sinks: typed raw tables, CSV exchange files, store uploads, lake folders."""
