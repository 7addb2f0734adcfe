"""Sources and sinks: landing files, decoding, bundles, text, matrices."""
