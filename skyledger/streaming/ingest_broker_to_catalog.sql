SELECT $weather_columns FROM $parsed_messages
