"""DataFrame operators: ordered scans, tumbling windows, watermarks and lateness, trailing windows, replay."""
