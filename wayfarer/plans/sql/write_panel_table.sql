-- The stored table equals the published panel.
SELECT * FROM published_panel
