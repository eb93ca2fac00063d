SELECT * FROM saved_models QUALIFY model_id = max(model_id) OVER ()
