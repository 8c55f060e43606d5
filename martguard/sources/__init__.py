"""Sources and sinks: table scans and writers, upload-folder workbooks."""
