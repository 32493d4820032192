"""Writers for the formats that the report tool imports: CSV, time-chunked CSV and fixed-width text."""
