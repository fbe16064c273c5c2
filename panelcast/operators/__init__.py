"""DataFrame-to-DataFrame operators over the weekly panel."""
