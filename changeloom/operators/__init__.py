"""DataFrame -> DataFrame operators over parsed change envelopes."""
